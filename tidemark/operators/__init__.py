"""DataFrame operators: current versions, load windows, upserts, marts, checks, reports and analytics."""
