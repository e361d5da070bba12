"""Experiment planning on large behavioural tables, as Spark DataFrame operators.

The package answers one question for a product team: how many devices, and how
many weeks of traffic, does an A/B test need to detect a given relative change
in an engagement metric?  It selects cohorts (by attribute, by cumulative usage
or by an in-session event funnel), computes per-device metrics over the four
complete weeks before a reference day, reduces their variance with CUPED and
sizes a two-sample t-test for every platform segment and design scenario.

Layout:

* ``sources``   - table readers with declared schemas, and typed loaders.
* ``functions`` - Column-level building blocks (periods, platforms, predicates,
  time arithmetic, power-analysis numerics).
* ``operators`` - ``DataFrame -> DataFrame`` operators (windows, roll-ups,
  metrics, units, cohorts, sessions, funnels, CUPED, power, sketches).
* ``plans``     - end-to-end jobs that wire operators to tables and write results.
* ``streaming`` - Structured Streaming ingestion and incremental state.
"""

__version__ = "0.1.0"
