"""fleetlens: Spark jobs for auditing software releases and host fleets.

The library reads captured release-API responses, host platform reports,
install reports, release archives and their published digests, and answers
the questions an installer answers for one host -- which release is latest,
is this host supported, should it upgrade, does the archive verify, what
would be placed where -- for every host and product at once.

Layout:

* ``audits``     -- one function per job, taking a session and the folder of
                    input tables.
* ``sources``    -- declared schemas and readers for the input tables
                    and for folders of release files.
* ``functions``  -- column expressions (HTTP status, version parsing, digest
                    parsing, platform lookup) shared by the jobs.
* ``operators``  -- one DataFrame job per question, grouped by input.
* ``plans``      -- installer modes composed from several operators.
* ``sinks``      -- written result tables, and tables that keep the newest row
                    per key.
* ``streaming``  -- Structured Streaming versions of the jobs.
"""

__all__ = ["session"]
