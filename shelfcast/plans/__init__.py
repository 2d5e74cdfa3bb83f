"""End-to-end batch jobs that read and validate their inputs and write their outputs."""
