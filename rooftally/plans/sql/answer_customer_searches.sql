SELECT search_id, match_count > 0 AS found, match_count, first_matches FROM search_answers
