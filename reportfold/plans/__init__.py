"""End-to-end batch jobs over tables stored in a folder."""
