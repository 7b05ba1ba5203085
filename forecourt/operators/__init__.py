"""DataFrame transformations that are independent of jobs and price models."""
