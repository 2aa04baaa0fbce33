"""Entity resolution: map operator names to companies, and companies to their parents."""
