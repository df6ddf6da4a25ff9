"""Sessionization and visit analytics. A visit is a host's run of requests without a long gap."""
