SELECT search_id, match_count, first_matches FROM search_answers
