"""Jobs that modify the state folder. Each moves it from one consistent snapshot to the next."""
