"""Column expressions shared by the jobs. They run inside the JVM; only the share remark for SQL is a Python aggregate."""
