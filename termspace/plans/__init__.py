"""End-to-end jobs that read input from paths, chain operators and write the output."""
