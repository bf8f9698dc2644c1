"""Change feed audits and replica reports, implemented as DataFrame transformations."""
