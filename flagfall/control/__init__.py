"""Pipeline control metadata: build history, source versions and pending work for each month."""
