SELECT * FROM critic_stats
