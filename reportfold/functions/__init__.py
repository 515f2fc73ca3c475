"""Column expressions shared by the jobs; all but URL resolution run inside the JVM."""
