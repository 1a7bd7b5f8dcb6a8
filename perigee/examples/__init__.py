"""Short, runnable example jobs that demonstrate each building block on the extracts."""
