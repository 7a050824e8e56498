"""Domain definitions for the passenger tables: column roles, imputation rules and features."""
