"""Jobs, reports and models for the movie catalog and its ratings."""
