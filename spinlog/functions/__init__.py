"""Column expressions shared by the jobs: calendar bounds, text rendering and typing."""
