"""Reports on the feed and the star schema: summaries, trends and timeliness."""
