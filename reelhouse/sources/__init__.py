"""Sources and sinks: pull tables, landed raw pages, stored tables, remote feeds."""
