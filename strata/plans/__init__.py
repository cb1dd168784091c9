"""Layer jobs and runnable queries composed from the operators."""
