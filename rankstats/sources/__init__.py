"""Inputs and outputs: raw number and pair lines, the measurement tables, and
versioned table writes that reruns can repeat safely."""
