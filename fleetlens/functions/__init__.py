"""Column expressions shared by the jobs.  All but ``archives`` are built-in
Spark functions, so they stay inside whole-stage code generation;
``archives`` is the Arrow-batch body that expands ZIP files in Python workers."""
