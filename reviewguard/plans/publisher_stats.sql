SELECT * FROM publisher_stats
