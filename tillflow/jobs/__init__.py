"""Jobs that maintain tables. Each takes its inputs and an output directory, and is safe to stop and rerun at any time."""
