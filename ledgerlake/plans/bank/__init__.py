"""Customer, account, branch and transaction pipelines, from raw exports to marts and models."""
