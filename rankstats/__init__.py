"""Rank-based statistics and reproducible noise on Spark DataFrames.

Every public operator takes and returns DataFrames and is built from Spark's own
expressions, so Catalyst plans it and the work is spread over the cluster:

* ``operators.prefix.running_totals`` is the shared engine: per-group running sums in
  value order, with big groups split into value ranges so no task ever holds a whole group.
* ``operators.ranking``: average ranks and 0-based sorted positions.
* ``operators.quantiles``: exact medians, interpolated quantiles, order statistics, MAD.
* ``operators.correlation``: Spearman's rho (plain and tie-corrected) and Kendall pair
  counts computed by divide and conquer instead of enumerating pairs.
* ``operators.noise``: keyed (reproducible) and unkeyed uniform noise with an audit.
* ``operators.approx``: sketch-based quantiles, percentiles and rank correlations.
* ``sources``: parsers for raw number and pair lines, table readers and a versioned writer.
* ``plans``: ready-made jobs over the measurement tables; ``streaming``: their streaming forms.
"""

__version__ = "0.1.0"
