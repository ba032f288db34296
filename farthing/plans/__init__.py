"""The mobile-wallet payments fact, built from the generic operators.

``rules``: the cost and revenue pricing rules; ``ledgers``: their distinct
unions; ``dimensions``: dimension key resolution; ``fact``: the fact grain and
its contract; ``refresh``: full and incremental loads; ``reports``: checks and
summaries over the fact and its sources.
"""
