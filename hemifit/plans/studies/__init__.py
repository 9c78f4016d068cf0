"""Study store maintenance and trial reports."""
