"""Entry points: batch jobs that write tables, and one function per report."""
