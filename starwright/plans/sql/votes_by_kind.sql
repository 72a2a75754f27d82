SELECT sum(num_votes)::BIGINT AS num_votes, title_type FROM titles GROUP BY title_type
