"""DataFrame-to-DataFrame operators with no side effects other than writing scratch data."""
