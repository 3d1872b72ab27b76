"""Column factories: pure expressions that stay inside whole-stage codegen."""
