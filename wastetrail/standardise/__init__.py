"""Map national sectors, substances and transfer classes to generic ones."""
