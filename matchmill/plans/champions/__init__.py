"""Champion reports: individual performance, matchups and team compositions."""
