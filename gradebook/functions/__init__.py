"""Column expressions shared by the jobs: scoring policies, exact means, text."""
