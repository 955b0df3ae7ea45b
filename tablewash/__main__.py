from tablewash.cli import main

main()
