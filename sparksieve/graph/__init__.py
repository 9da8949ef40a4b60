"""Property graphs backed by vertex and edge DataFrames, and graph algorithms on edge tables."""
