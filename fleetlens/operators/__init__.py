"""One DataFrame job per question, grouped by the table it starts from."""
