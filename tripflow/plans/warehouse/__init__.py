"""The star schema: staging views, the trip fact table, its dimensions and the revenue mart."""
