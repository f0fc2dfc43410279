"""Production settings shared by the jobs and the corpus pipeline."""

from __future__ import annotations

from wastetrail.llm.chat import ChatTemplate
from wastetrail.llm.tokens import TextEncoder, vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 1024
END_ID = 2

# The fold (one fifth of the documents) held out from training for each model type.
CLASSIFIER_FOLD = 0
LIKELIHOOD_FOLD = 1

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY = 0.3

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10

# Crawl policy rules as (action, host, path).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# URL blocklist for advertising, gambling, adult and spam sites, and non-content pages.
BLOCKED_PATTERNS = (
    "||ads^",
    "||adult^",
    "||spam^",
    "^casino^",
    "^porn^",
    "^free^bets^",
    "^cheap^*pills^",
    "/wp-admin/",
    "^phpsessid=",
)


def text_encoder() -> TextEncoder:
    return TextEncoder(vocabulary_path(TOKENIZER_FILE))


def chat_template() -> ChatTemplate:
    return ChatTemplate(text_encoder())
