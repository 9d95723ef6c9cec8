"""Column expressions used by the jobs. Everything here stays inside the JVM."""
