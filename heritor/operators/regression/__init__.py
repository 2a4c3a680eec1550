"""LD score regression implemented as grouped aggregations.

The model (Bulik-Sullivan et al. 2015, Finucane et al. 2015) says that a SNP's expected chi-square
is ``intercept + n * sum(tau_c * ld_c)`` over annotations ``c``. An annotation with ``M_c`` SNPs
accounts for the heritability ``M_c * tau_c``, and an intercept above 1 indicates confounding.

Weighted least squares needs only sums over SNPs, so each task aggregates its own partition and
only the partial sums are shuffled. No task ever has to hold an entire study.
"""
