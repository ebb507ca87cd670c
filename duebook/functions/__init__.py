"""Column expressions shared by the jobs. All of them are built-ins and run in the JVM."""
