SELECT * FROM discovered_signatures
