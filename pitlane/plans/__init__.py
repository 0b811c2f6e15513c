"""Jobs over an archive folder: each function takes a session and the folder that
holds the loaded tables, builds its plan from the operators, and returns a DataFrame
(or writes tables and returns a manifest)."""
