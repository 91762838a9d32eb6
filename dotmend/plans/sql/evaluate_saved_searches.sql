SELECT * FROM saved_hits
