"""Pipeline stages from the watched folder to validated marts, and their orchestration."""
