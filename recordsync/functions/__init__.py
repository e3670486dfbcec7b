"""Column expressions for the service's text formats. All of them run in the JVM."""
