"""DataFrame transforms over plays, topic messages and the results log."""
