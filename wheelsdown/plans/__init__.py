"""End-to-end batch jobs. Each job takes its inputs and an output directory, then writes and verifies its results."""
