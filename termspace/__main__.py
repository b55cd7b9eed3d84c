from termspace.cli import main

main()
