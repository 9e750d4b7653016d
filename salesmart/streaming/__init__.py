"""Structured Streaming form of the landing-folder load."""
