"""Reports on a version history: current state, point-in-time snapshots, and the changes between them."""
