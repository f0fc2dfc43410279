-- uses: labelled_places as places, tri_placed_lines
SELECT * FROM tri_placed_lines
