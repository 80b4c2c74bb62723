"""Video analytics on the live feed: popularity, view growth and time on the trending lists."""
