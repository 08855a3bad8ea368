"""Parse downloaded files, web pages and API responses into typed tables."""
