"""Column expressions and small numerical kernels shared by the operators."""
