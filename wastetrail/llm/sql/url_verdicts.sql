WITH parsed AS (
    SELECT page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['h', 'p', 'q']) AS parts,
        translate(parts['h'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts['p'] AS path,
        host || path || parts['q'] AS address
    FROM pages
), sites (site, prefix, decision) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns (written, regex) AS (
    VALUES ('||ads^', '^([^/?]*\.)?ads([^a-z0-9]|$)'),
        ('||adult^', '^([^/?]*\.)?adult([^a-z0-9]|$)'),
        ('||spam^', '^([^/?]*\.)?spam([^a-z0-9]|$)'),
        ('^casino^', '(^|[^a-z0-9])casino([^a-z0-9]|$)'),
        ('^porn^', '(^|[^a-z0-9])porn([^a-z0-9]|$)'),
        ('^free^bets^', '(^|[^a-z0-9])free[^a-z0-9]bets([^a-z0-9]|$)'),
        ('^cheap^*pills^', '(^|[^a-z0-9])cheap[^a-z0-9].*pills([^a-z0-9]|$)'),
        ('/wp-admin/', '/wp-admin/'),
        ('^phpsessid=', '(^|[^a-z0-9])phpsessid=')
), judged AS (
    SELECT page_id, host, path,
        (
            SELECT max_by({'rule': site || prefix, 'decision': decision}, length(site || prefix))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        ) AS winner,
        (SELECT max(written) FROM patterns WHERE regexp_matches(address, regex, 'is')) AS blocker
    FROM parsed
)
SELECT page_id, host, path, winner.rule AS rule,
    coalesce(winner.decision, if(blocker IS NULL, 'allow', 'block')) AS verdict,
    if(winner IS NULL, blocker, NULL) AS pattern
FROM judged
