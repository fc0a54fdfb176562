"""Reusable DataFrame operators: feed de-duplication, grade dating, dense ids."""
