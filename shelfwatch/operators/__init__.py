"""DataFrame transformations for price series and statistics, with utilities for running them at scale."""
