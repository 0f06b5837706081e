"""JSON feeds: polled weather and cryptocurrency APIs, and client intake records."""
