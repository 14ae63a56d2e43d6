"""Jobs that build and maintain a stored model and publish extracts from it."""
