from metrikeep.cli import main

main()
