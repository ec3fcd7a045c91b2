"""Example jobs that each apply a single operation to the source datasets.

Use them as templates for new jobs, or to inspect a step in isolation from its pipeline layer.
"""
