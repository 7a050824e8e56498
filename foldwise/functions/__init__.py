"""Column expressions. Nothing here starts a job, so all of it works on streams too."""
