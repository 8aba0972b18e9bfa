"""Business logic and jobs for the bank and its shop, built from the generic operators."""
