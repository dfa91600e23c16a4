"""DataFrame-in, DataFrame-out building blocks of the studio's jobs."""
